"""Jobs that prepare text, chats, web pages and vectors for model training.

Each module holds one operator with a general interface, plus the job that
applies it to a folder of tables (``documents``, ``embeddings``, ``pages``,
``benchmark``, ``labels``, ``conversations`` as ``<name>.parquet``).
"""
