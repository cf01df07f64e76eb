"""Jobs on `passengers`, a passenger manifest with survival labels."""
