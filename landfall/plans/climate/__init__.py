"""Temperature reports: monthly time series per site, climate normals, trends and data gaps."""
