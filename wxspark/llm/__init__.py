"""Preparing training text at scale: deduplication, filtering, extraction, tokenizing and packing.

Every module takes DataFrames and returns DataFrames; :mod:`wxspark.llm.queries`
applies the operators to the tables of a folder.
"""
