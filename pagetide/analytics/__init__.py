"""Reports and models over the warehouse tables, implemented as DataFrame transformations."""
