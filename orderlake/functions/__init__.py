"""Column expressions shared by the jobs: parsing, dates, identities and record codecs."""
