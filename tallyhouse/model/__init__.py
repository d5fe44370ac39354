"""Business rules as pure transformations, shared by batch loads, streaming jobs and reports."""
