SELECT * FROM ${dimension_refresh}
