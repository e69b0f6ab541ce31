"""Ad hoc queries: run untrusted SELECT statements against the fact table and its views."""
