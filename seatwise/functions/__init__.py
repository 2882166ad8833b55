"""Column functions shared by the operators: text cleaning and date parsing."""
