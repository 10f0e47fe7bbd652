"""Operations for preparing text corpora that language models are trained on.

Each module holds one operator with its own general interface; ``jobs`` applies the
operators to a folder of tables. Text work runs inside Spark tasks on Arrow batches, and
only fixed-size summaries travel through the Spark driver.
"""
