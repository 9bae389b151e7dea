"""Customer ids, purchases, credit terms and loyalty balances derived from the source exports."""
