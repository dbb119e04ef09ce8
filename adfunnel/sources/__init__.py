"""Reading the raw inputs and reading or writing warehouse tables and databases."""
