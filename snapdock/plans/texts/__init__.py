"""Jobs for tables that were loaded as strings because their column types were unknown."""
