"""Readers and writers for table folders, databases, block files and the histogram export."""
