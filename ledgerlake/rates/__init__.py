"""Exchange rate ingestion, daily rates and currency conversion."""
