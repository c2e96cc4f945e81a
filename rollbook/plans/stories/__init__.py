"""Stories, the reports that visitors post about schools, with their answers and photos."""
