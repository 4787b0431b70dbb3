"""Operators that turn raw web text, vectors and chats into training data.

Each module holds one operator with its own DataFrame interface;
:mod:`weft.llm.jobs` applies them to the tables of a data folder.
"""
