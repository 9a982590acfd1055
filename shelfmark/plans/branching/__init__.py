"""Jobs that apply edits from, diff and merge catalogue branches."""
