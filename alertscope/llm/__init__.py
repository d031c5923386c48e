"""Operations on text corpora for language-model training data.

Every module holds one operator: a function over a DataFrame of documents that
keeps its own general interface, and a job taking (spark, tables_dir) that runs
it over a whole table.  Documents have the columns ``doc_id`` and ``text``;
further columns pass through untouched.
"""
