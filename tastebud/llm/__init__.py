"""Operations on text corpora that prepare training data for language models:
extraction, scoring, filtering, deduplication, mixing, formatting and
tokenization, each a DataFrame job over ``documents``, ``pages`` or
``conversations`` tables."""
