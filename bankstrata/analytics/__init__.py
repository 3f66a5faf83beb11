"""Reports on accounts, customers, staff, payments and loans."""
