"""DataFrame transformations over table rows and change logs."""
