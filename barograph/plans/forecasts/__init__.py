"""Reports on forecast values, revisions and accuracy."""
