FROM cell_months
