"""Sources: tables, text lines, image files and the keyword queue."""
