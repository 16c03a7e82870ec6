"""DataFrame-in, DataFrame-out building blocks for catalogue, sales, stock, checkout and forecasting."""
