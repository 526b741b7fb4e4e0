"""The star schema: dimensions with licence history, two fact tables, and the reports built on them."""
