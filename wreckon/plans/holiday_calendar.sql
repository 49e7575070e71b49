SELECT state, holiday_date FROM holiday_dim
