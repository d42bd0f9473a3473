"""Dashboard datasets: charts, slicers and the data model that links them."""
