"""Jobs that submit books to the marking service, which identifies a book's learning outcomes."""
