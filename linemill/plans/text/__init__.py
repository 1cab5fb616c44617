"""Text and word list analytics: word counts, indexes, search, anagrams and topics."""
