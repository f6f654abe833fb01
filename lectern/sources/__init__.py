"""Reading and writing tables, exports and document collections."""
