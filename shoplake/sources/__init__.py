"""Reading shop tables, landing CSV batches and storing tables."""
