"""``DataFrame -> DataFrame`` transforms of the loan pipeline and its reports."""
