"""Readers and writers for table directories, feed documents, web pages, files, backups and databases."""
