"""Text corpus preparation for language model training.

The operators take documents as a DataFrame with an integer `doc_id` and a `text` column. They share these rules:

- Null text is treated as empty, text is never truncated on read, and an empty input produces an empty result.
- A document is identified by (`doc_id`, `text`). Duplicate rows count as one document and all get its result;
  rows that share only the id are different documents. A null id is valid and sorts first.
- Other columns never affect the result. Operators that return the input columns pass them through,
  except that a result column overwrites an input column of the same name.
"""
