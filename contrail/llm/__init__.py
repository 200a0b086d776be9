"""Preparing text, chat, page and vector tables for training language models.

Every operator takes and returns DataFrames and works on any table size: rows
are streamed through the tasks in batches, and only bounded models (a language
profile, a codebook, an automaton) travel to the executors whole.
"""
