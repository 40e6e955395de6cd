"""Reading landed and stored tables, the feed document and race pages."""
