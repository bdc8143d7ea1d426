from lakeloom.cli import main

main()
