"""Web archive support: read legacy ARC files, convert them to WARC, and read WARC files."""
