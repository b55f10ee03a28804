"""Operations that prepare text corpora for language-model training.

Each module is one operation over DataFrames; beside it stands the job that
applies it to the tables of a folder. Nothing outside this package uses it.
"""
