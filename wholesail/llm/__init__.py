"""Operations for preparing language-model training data: mixing, chat
formatting, near-duplicate joins, tokenising, web archives, quality rules,
sharding, URL filters, toxicity scores and document fingerprints."""
