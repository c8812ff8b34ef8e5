"""Readers and writers: the book tables, the results log and the capture feed."""

from assay.sources.book import (Book, load_book, load_table, read_saved, read_saved_book, row_counts, save_book,
                                save_table)

__all__ = ["Book", "load_book", "load_table", "read_saved", "read_saved_book", "row_counts", "save_book",
           "save_table"]
