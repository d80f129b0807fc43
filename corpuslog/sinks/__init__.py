"""Writers of sorted ``key<TAB>value`` text, whole or one file per bucket."""
