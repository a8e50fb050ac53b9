"""Native column expressions for monetary amounts and timestamps."""
