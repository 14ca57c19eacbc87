"""Writers: headered CSV output and keyed reporting stores."""
