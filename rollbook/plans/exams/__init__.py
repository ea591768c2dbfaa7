"""Score sheets and analyses from saved exam reports."""
