"""Operators that prepare text for language-model training, each a Spark job over a table
of documents or conversations.  ``emulsion.llm.jobs`` runs them over a folder of tables."""
