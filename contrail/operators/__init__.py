"""DataFrame -> DataFrame operators over raw and cleaned flights."""
