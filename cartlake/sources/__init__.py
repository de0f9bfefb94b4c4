"""Reading landed files and input tables, and writing archived lines back out as files."""
