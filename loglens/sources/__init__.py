"""Reading log folders, line tables and saved reports; writing report folders and the records table."""
