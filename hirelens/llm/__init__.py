"""Preparing text for training language models: cleaning, counting, packing,
near-duplicate search, archiving and chat rendering over DataFrames.

Nothing else in the package imports this one. The functions of
``(spark, root)`` that run each operator over a folder of tables are in
``hirelens.llm.queries``.
"""
