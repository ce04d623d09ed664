"""Statistical models fitted to candles, trades and health metrics."""
