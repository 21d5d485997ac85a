"""Training-data operators: filters, deduplication, mixing, packing, chat
formatting, scoring and search over large text and vector tables."""
