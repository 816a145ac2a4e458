"""Load plans that move requests from raw extracts to silver, and from silver to the star schema."""
