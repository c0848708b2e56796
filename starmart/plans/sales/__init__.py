"""Sales reporting. A sale is an item with a matching order of any status, duplicates included."""
