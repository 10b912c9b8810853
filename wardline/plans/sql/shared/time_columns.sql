COLUMNS('_date$')
