"""Model families, each fitted for many groups at once and stored as table rows."""
