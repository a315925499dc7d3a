"""Operations that prepare text corpora for training language models:
filtering, de-duplication, scanning, mixing, packing, scoring and search."""
