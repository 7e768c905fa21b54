"""Writers: printed-tuple text, grouped delivery to an external writer, topic records."""
