"""Full and incremental builds of four dimensions and two fact tables from the raw feeds."""
