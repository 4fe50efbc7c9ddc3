"""Reports over the whole log: sessions, categories, products, users and traffic."""
