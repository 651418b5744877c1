"""Operations on text corpora for language-model training data: tokens, near copies, quality, archives."""
