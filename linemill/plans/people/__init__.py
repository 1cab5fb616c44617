"""Records about people: email addresses, job adverts, social accounts and exam results."""
