"""Entity resolution for serials and element ids that refer to the same equipment."""
