"""The reports, one function per report, grouped by subject: `funnel`,
`awards`, `hires`, `ledger`, `employers`, `postings`, `profiles`, `intake`,
the wide `reports`, and `details` for the lists that they carry
operational tables. `codes` holds the business codes and labels; `sql` holds
the DuckDB reference SQL the tests compare with."""
