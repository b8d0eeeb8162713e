"""Training-data operations: de-duplication, token files, mixing, search, encoding, language, archives, chat.

Nothing else in the library imports this package.  Every operator takes and
returns DataFrames; ``queries`` holds the jobs over a tables folder.
"""
