"""Operations on text and vector tables for preparing language-model training data."""
